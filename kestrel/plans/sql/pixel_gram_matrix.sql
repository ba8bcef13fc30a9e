-- X'X of the training pixel matrix by a cell self-join on the row index.
WITH t AS (
  SELECT image_id, pixels, row_number() OVER (ORDER BY image_id) - 1 AS i
  FROM digit_images WHERE subset = 'train' AND pixels IS NOT NULL AND len(pixels) = 784 AND len(list_filter(pixels, lambda p: p IS NULL OR p < 0 OR p > 255)) = 0
),
c AS (SELECT i, image_id, unnest(pixels) AS p, unnest(range(784)) AS j FROM t),
cells AS (SELECT CAST(i AS BIGINT) AS i, CAST(j AS INTEGER) AS j, image_id, p / 255.0 AS v FROM c WHERE p <> 0)
SELECT a.j AS j1, b.j AS j2, sum(a.v * b.v) AS v
FROM cells a JOIN cells b ON a.i = b.i
GROUP BY a.j, b.j
HAVING sum(a.v * b.v) <> 0
