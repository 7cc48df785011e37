-- uses: _p2_rules
SELECT a.*, list_sort(list_filter([
         CASE WHEN a.LOT_NUM IN (SELECT LOT_NUM FROM p2_missing) THEN 'Missing' END,
         CASE WHEN a.LOT_NUM IN (SELECT LOT_NUM FROM p2_one_batch) THEN 'One Batch' END,
         CASE WHEN a.LOT_NUM IN (SELECT LOT_NUM FROM p2_value_errors) THEN 'Value Error' END,
         CASE WHEN a.LOT_NUM IN (SELECT LOT_NUM FROM p2_zero) THEN 'Zero Material' END], lambda x: x IS NOT NULL)) AS reasons
FROM p2_additions a WHERE a.LOT_NUM IN (SELECT LOT_NUM FROM p2_bad)
