SELECT gl_posting.*, request_datetime, response_datetime, history FROM gl_posting JOIN requests USING (event_id)
