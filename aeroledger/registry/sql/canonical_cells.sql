-- The list `cells` with padding, spellings of blank, spellings of numbers and the order of lists taken out.
list_transform(
    list_transform(cells, lambda cell: regexp_replace(coalesce(cell, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')),
    lambda cell: CASE
        WHEN cell IN ('', 'nan', 'None') THEN ''
        WHEN regexp_full_match(cell, '\[\s*((''[^'']*''|"[^"]*")\s*(,\s*(''[^'']*''|"[^"]*")\s*)*(,\s*)?)?\]')
            THEN coalesce(array_to_string(
                list_sort([item[2:-2] FOR item IN regexp_extract_all(cell, '''[^'']*''|"[^"]*"')]), '|'
            ), '')
        WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(cell AS DOUBLE))
            THEN ' number ' || (try_cast(cell AS DOUBLE) + 0.0)
        ELSE cell
    END
)
