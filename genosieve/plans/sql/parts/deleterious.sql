WITH candidates AS {{carried}}
SELECT * FROM {{kept_candidates}}
