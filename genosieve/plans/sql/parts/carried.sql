WITH sites AS {{loaded_sites}}, thresholds AS {{default_thresholds}}
SELECT * FROM {{carried_sites}}
