SELECT *, nomor_referensi AS reference_no, nomor_referensi_fwd AS reference_no_fwd FROM downstream
