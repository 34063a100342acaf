SELECT file_id,
       coalesce(min(biospecimen_id) FILTER (NOT split_from_multi_allelic AND AS_TEXT(adjusted_calls) <> '[0, 0]'
                                            AND chromosome IN (SELECT chromosome FROM {{canonical_consequences}})),
                'unknown') AS sample_name,
       count(*) AS records
FROM {{loaded_calls}} GROUP BY file_id
