-- Pixel sums of each digit's training images, every image weighted by its dot product with the digit's mean image.
WITH c AS (SELECT image_id, label AS digit, unnest(pixels) / 255.0 AS u, unnest(range(784)) AS j
           FROM digit_images
           WHERE subset = 'train' AND label BETWEEN 0 AND 9 AND len(pixels) = 784
             AND len(list_filter(pixels, lambda p: p BETWEEN 0 AND 255)) = 784),
     s AS (SELECT digit, j, avg(u) AS mean FROM c GROUP BY digit, j),
     w AS (SELECT image_id, digit, sum(u * mean) AS weight FROM c JOIN s USING (digit, j) GROUP BY image_id, digit),
     d AS (SELECT digit, sum(weight) AS weights FROM w GROUP BY digit),
     m AS (SELECT c.digit, c.j, sum(c.u * w.weight) AS weighted_sum FROM c JOIN w USING (image_id, digit) GROUP BY c.digit, c.j)
SELECT CAST(digit AS INTEGER) AS digit, CAST(j AS INTEGER) AS j, weighted_sum, weighted_sum / weights AS template,
       sum(weighted_sum) OVER () AS total
FROM m JOIN d USING (digit) WHERE weighted_sum > 0
