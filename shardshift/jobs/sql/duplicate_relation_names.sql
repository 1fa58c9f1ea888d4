SELECT db_name, rel_name, list_sort(list_distinct(list(schema_name))) AS schemas, count(*) AS objects
FROM relations WHERE kind IN ('table', 'partitioned', 'partition') GROUP BY db_name, rel_name
HAVING count(DISTINCT schema_name) >= 2
