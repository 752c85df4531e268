"""DataFrame operators of the sync: snapshots, stock, articles, warehouses,
facts, checkpoints, entities and audits."""
