SELECT *, 'https://app.example/ui/#/queries/addedit?queryId=' || query_id AS query_url FROM saved_queries
