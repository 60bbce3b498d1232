SELECT article_id, stored.title AS stored_title, incoming.title AS incoming_title,
       stored.title <> incoming.title AS title_changed,
       incoming.word_count - stored.word_count AS word_count_change, loaded_at
FROM {{silver}} AS incoming JOIN stored_facts AS stored USING (article_id)
