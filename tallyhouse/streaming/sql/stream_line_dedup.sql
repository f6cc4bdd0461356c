SELECT DISTINCT * FROM {{line_versions}}
