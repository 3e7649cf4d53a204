WITH RECURSIVE links AS (
    SELECT DISTINCT change_id, prev_custkey, c_custkey FROM customer_feed
    WHERE prev_custkey IS NOT NULL AND c_custkey IS NOT NULL
), edges AS (
    SELECT prev_custkey AS a, c_custkey AS b FROM links UNION SELECT c_custkey, prev_custkey FROM links
), reach AS (
    SELECT a AS origin, a AS node FROM edges UNION SELECT origin, b FROM reach JOIN edges ON a = node
), members AS (
    SELECT origin AS c_custkey, min(node) AS lineage_id, count(*) AS key_count FROM reach GROUP BY 1
), moves AS (
    SELECT lineage_id, count(*) AS move_count, arg_max(c_custkey, change_id) AS latest_custkey
    FROM links JOIN members USING (c_custkey) GROUP BY 1
)
SELECT * FROM members JOIN moves USING (lineage_id)
