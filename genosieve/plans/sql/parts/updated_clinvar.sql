WITH deciding AS (
    SELECT * FROM {{valid_changes}}
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT chromosome, start, reference, alternate, name, clin_sig, conditions, geneinfo, changed_at
FROM (SELECT * FROM deciding WHERE change_type = 'upsert'
      UNION ALL BY NAME SELECT * FROM clinvar ANTI JOIN deciding USING (name))
