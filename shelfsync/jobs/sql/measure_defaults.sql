SELECT id, coalesce(package_rel, 0.0) AS package_rel, coalesce(piece_volume, 0.0) AS piece_volume FROM article
