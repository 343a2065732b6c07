SELECT side, document_id, posted_at, raw_reference FROM entries
