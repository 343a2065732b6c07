SELECT journal_no, reference_no, regexp_replace(reference_no, padding, '', 'g') AS stripped FROM journal, cleaning
