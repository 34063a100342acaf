SELECT {{report_columns}} FROM {{deleterious}}
