SELECT cell, count(*) AS hotel_count, y * 180 / grid_rows - 90 AS south, (y + 1) * 180 / grid_rows - 90 AS north,
       x * 360 / grid_columns - 180 AS west, (x + 1) * 360 / grid_columns - 180 AS east
FROM entries JOIN cell_positions USING (cell)
GROUP BY ALL
