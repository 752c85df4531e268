SELECT id, CAST(round(CAST(coalesce(piece_volume, 0.0) AS VARCHAR)::DECIMAL(38,10), 3) AS DECIMAL(18,3)) AS piece_volume FROM article
