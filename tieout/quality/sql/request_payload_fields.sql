SELECT history, event_id, request_datetime, payload_state, nomor_referensi, nomor_referensi_fwd, keterangan
FROM parsed_requests
