-- The article fields of a JSON object.
struct_pack(
    article_id := $input->>'article_id', title := $input->>'title', author := $input->>'author',
    published_at := $input->>'published_at', category := $input->>'category', content := $input->>'content',
    source := $input->>'source', url := $input->>'url', language := $input->>'language',
    scraped_at := $input->>'scraped_at', country := $input->>'country')
