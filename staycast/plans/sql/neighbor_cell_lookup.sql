WITH neighbors AS (
    SELECT own.cell AS own_cell, other.cell
    FROM cell_positions AS own
    JOIN cell_positions AS other
      ON length(own.cell) = length(other.cell) AND own.cell <> other.cell AND abs(own.y - other.y) <= 1
     AND abs(own.x - other.x) IN (0, 1, own.grid_columns - 1)
    WHERE length(own.cell) > 3
),
own_cells AS (SELECT reading_id, left(geohash, unnest([5, 4, 3])) AS own_cell FROM readings)
SELECT reading_id, hotel_id, cell, length(cell)::INTEGER AS "precision", adjacent
FROM (SELECT reading_id, own_cell AS cell, false AS adjacent FROM own_cells
      UNION ALL SELECT reading_id, cell, true FROM own_cells JOIN neighbors USING (own_cell))
JOIN entries USING (cell)
QUALIFY rank() OVER (PARTITION BY reading_id ORDER BY length(cell) DESC, adjacent) = 1
