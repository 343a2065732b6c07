SELECT event_id, nomor_referensi, nomor_referensi_fwd, keterangan FROM parsed_requests WHERE payload_state <> 'INVALID'
