SELECT *, lowered
    .regexp_replace('''[^'']*''|[0-9]+', '?', 'g')
    .regexp_replace('[ \t\n\v\f\r]+', ' ', 'g')
    .regexp_replace('[?][?, ]*[?]', '?', 'g')
    .trim(' ') AS shape
FROM ${application_statements}
