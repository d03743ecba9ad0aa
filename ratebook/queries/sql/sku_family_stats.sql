SELECT * EXCLUDE (family, sku) FROM tree_leaves
