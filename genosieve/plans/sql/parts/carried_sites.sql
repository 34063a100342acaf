-- Reads `sites` and `thresholds`: the unsplit sites with one alternate that their sample carries.
SELECT * FROM {{adjusted_sites}}
WHERE NOT split_from_multi_allelic AND alternate IS NOT NULL AND AS_TEXT(adjusted_calls) <> '[0, 0]'
