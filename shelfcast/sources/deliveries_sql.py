"""DuckDB SQL for parsing and validating the lines of delivered files."""

_CSV_FIELD_PATTERN = """(?:"(?:[^"]|"")*"|[^",]*)"""

# Split each line into ``fields``, which is null if the line is empty or incorrectly quoted.
SPLIT_LINES = f"""
    with cleaned as (
        select file_name, line_no,
               regexp_replace(regexp_replace(line_text, '^' || chr(65279), ''),
                              chr(13) || '$', '') line
        from sales_file_lines)
    select *,
           case when line <> '' and regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')
                then [if(f like '"%', replace(f[2:-2], '""', '"'), f)
                      for f in regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)] end fields
    from cleaned"""

INTEGER_PATTERN = "'-?[0-9]+'"
DECIMAL_PATTERN = r"'-?[0-9]+(\.[0-9]+)?'"
