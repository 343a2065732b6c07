SELECT batch_id, record_no,
    if(list_contains(missing_words, request_datetime), NULL, request_datetime) AS request_datetime,
    if(list_contains(missing_words, response_datetime), NULL, response_datetime) AS response_datetime,
    if(list_contains(missing_words, event_id), NULL, event_id) AS event_id,
    if(list_contains(missing_words, account_id), NULL, account_id) AS account_id,
    if(list_contains(missing_words, branch_code), NULL, branch_code) AS branch_code,
    if(list_contains(missing_words, amount), NULL, amount) AS amount,
    if(list_contains(missing_words, jenis_mutasi), NULL, jenis_mutasi) AS jenis_mutasi,
    if(list_contains(missing_words, nomor_referensi), NULL, nomor_referensi) AS nomor_referensi,
    if(list_contains(missing_words, nomor_referensi_fwd), NULL, nomor_referensi_fwd) AS nomor_referensi_fwd,
    if(list_contains(missing_words, keterangan), NULL, keterangan) AS keterangan,
    if(list_contains(missing_words, amount_debit), NULL, amount_debit) AS amount_debit,
    if(list_contains(missing_words, amount_credit), NULL, amount_credit) AS amount_credit,
    if(list_contains(missing_words, reference_no), NULL, reference_no) AS reference_no,
    if(list_contains(missing_words, reference_no_fwd), NULL, reference_no_fwd) AS reference_no_fwd
FROM staged_downstream, cleaning
