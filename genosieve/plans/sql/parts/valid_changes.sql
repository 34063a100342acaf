SELECT DISTINCT * FROM clinvar_changes WHERE name IS NOT NULL AND change_type IN ('upsert', 'delete')
