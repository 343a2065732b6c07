SELECT event_id, nomor_referensi, nomor_referensi_fwd, keterangan,
    nomor_referensi AS reference_no, nomor_referensi_fwd AS reference_no_fwd
FROM parsed_requests
WHERE payload_state <> 'INVALID'
