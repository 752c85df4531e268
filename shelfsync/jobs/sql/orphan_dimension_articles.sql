SELECT id, xid, name FROM dim_article d WHERE NOT EXISTS (SELECT 1 FROM article a WHERE a.id = d.xid)
