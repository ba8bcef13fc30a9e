-- Wires per desk and topic (null topic included) and their share of the desk's wires.
SELECT desk, topic, CAST(count(*) AS BIGINT) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY desk) AS share
FROM newswires GROUP BY desk, topic
