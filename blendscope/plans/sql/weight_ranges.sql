SELECT LOT_NUM, MaterialID,
       CASE WHEN count(TARGET) = count(*) THEN max(TARGET) END AS TarMax,
       CASE WHEN count(TARGET) = count(*) THEN min(TARGET) END AS TarMin,
       CASE WHEN count(TARGET) = count(*) THEN max(TARGET) - min(TARGET) END AS TarRange,
       CASE WHEN count(ACTUAL) = count(*) THEN max(ACTUAL) END AS ActMax,
       CASE WHEN count(ACTUAL) = count(*) THEN min(ACTUAL) END AS ActMin,
       CASE WHEN count(ACTUAL) = count(*) THEN max(ACTUAL) - min(ACTUAL) END AS ActRange,
       CASE WHEN count(END_TIME) = count(*) THEN max(END_TIME) END AS EndTime
FROM p2_additions GROUP BY LOT_NUM, MaterialID
