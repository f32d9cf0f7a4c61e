-- uses: catalog_entries
SELECT catalog_id, pos, category, description FROM catalog_entries
