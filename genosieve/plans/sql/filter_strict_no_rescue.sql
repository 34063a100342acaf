WITH sites AS {{loaded_sites}},
     thresholds AS (SELECT 0.00005::DOUBLE AS maf, 0.5::DOUBLE AS dpc_l, 0.8::DOUBLE AS dpc_u, 0.3::DOUBLE AS aaf),
     candidates AS {{carried_sites}}
SELECT {{base_report_columns}} FROM {{judged_candidates}} WHERE passes
