-- The slow log with its text as UTF-8. Invalid bytes are repaired in hexadecimal: each well-formed sequence
-- is put in brackets, each broken one leaves empty brackets, and those become U+FFFD.
SELECT *, coalesce(
    try(decode(sql_text)),
    decode(unhex(translate(replace(regexp_replace(
        hex(sql_text),
        '([0-7].|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB]|ED[89]|E[1-9A-CEF][89AB]).[89AB].'
        || '|(?:F0[9AB]|F48|F[1-3][89AB]).[89AB].[89AB].)'
        || '|(?:E0[AB]|ED[89]|E[1-9A-CEF][89AB]).|(?:F0[9AB]|F48|F[1-3][89AB]).(?:[89AB].)?|..',
        '[\1]', 'g'), '[]', 'EFBFBD'), '[]', '')))
) AS query
FROM slow_log
