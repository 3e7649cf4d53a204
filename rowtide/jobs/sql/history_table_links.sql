WITH RECURSIVE walk AS (
    SELECT object_id AS root_id, [object_id] AS passed, * FROM db_objects WHERE temporal_type = 2
    UNION ALL
    SELECT root_id, list_append(passed, linked.object_id), linked.*
    FROM walk JOIN db_objects AS linked ON linked.object_id = walk.history_table_id
    WHERE NOT list_contains(passed, linked.object_id)
)
SELECT root_id, object_id, (len(passed) - 1)::INT AS depth,
    '[' || replace(schema_name, ']', ']]') || '].[' || replace(object_name, ']', ']]') || ']' AS table_name,
    temporal_type
FROM walk
