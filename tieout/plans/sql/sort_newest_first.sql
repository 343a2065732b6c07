SELECT row_number() OVER (
        ORDER BY request_datetime DESC, response_datetime NULLS FIRST, event_id, account_id, branch_code NULLS FIRST,
            amount NULLS FIRST, jenis_mutasi NULLS FIRST, nomor_referensi NULLS FIRST, nomor_referensi_fwd NULLS FIRST,
            keterangan NULLS FIRST) AS place,
    *
FROM downstream
