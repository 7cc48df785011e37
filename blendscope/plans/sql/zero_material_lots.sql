SELECT LOT_NUM, count(*) FILTER (WHERE MaterialID = 0) AS zero_rows, count(*) AS rows,
       CASE WHEN count(END_TIME) = count(*) THEN max(END_TIME) END AS EndTime
FROM p2_additions GROUP BY LOT_NUM HAVING count(*) FILTER (WHERE MaterialID = 0) > 0
