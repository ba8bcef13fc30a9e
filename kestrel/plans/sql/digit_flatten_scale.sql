-- Valid images (784 non-null pixels in 0..255) with pixels / 255 as 32-bit floats.
SELECT image_id, subset, label, list_transform(pixels, lambda p: CAST(p / 255.0 AS FLOAT)) AS features
FROM digit_images
WHERE pixels IS NOT NULL AND len(pixels) = 784 AND len(list_filter(pixels, lambda p: p IS NULL OR p < 0 OR p > 255)) = 0
