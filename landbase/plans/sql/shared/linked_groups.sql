-- For each node of `links` (a, b), which go both ways: the smallest node that it is connected to.
WITH RECURSIVE reached (node, smaller) AS (
    SELECT a, a FROM links
    UNION
    SELECT b, smaller FROM reached JOIN links ON a = node WHERE smaller < b
)
SELECT node, min(smaller) AS smallest FROM reached GROUP BY node
