WITH articles AS {{streamed_silver}}
SELECT * FROM {{facts(articles)}} ANTI JOIN stored_facts USING (article_id)
