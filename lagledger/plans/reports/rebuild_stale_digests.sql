SELECT *, true AS rebuilt, NULL::INT AS changed_sections FROM ${digest_backfill}
