-- The words of a text in lower case. Unicode lowers a dotted capital I to two characters; DuckDB doesn't.
regexp_extract_all(lower(replace($input, 'İ', 'i' || chr(775))), '[\p{L}\p{N}_]+')
