SELECT biospecimen_id,
       row_number() OVER (
           PARTITION BY biospecimen_id
           ORDER BY known DESC, list_position(['HIGH', 'MODERATE', 'LOW', 'MODIFIER'], worst_impact) NULLS LAST,
                    max_ratio DESC NULLS LAST, chromosome, start, reference, alternate)::INTEGER AS priority,
       chromosome, start, reference, alternate, symbols, known, worst_impact, max_ratio
FROM {{report_findings}} QUALIFY priority <= 10
