-- The day of publication or, failing that, of the scrape.
coalesce({{iso_reading(published_at)}}, {{iso_reading(scraped_at)}})::DATE
