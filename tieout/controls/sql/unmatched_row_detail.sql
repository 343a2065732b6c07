SELECT status, e.reference_no, document_id, posted_at, branch_code, amount_debit, amount_credit, description
FROM entries e JOIN presence p ON e.reference_no IS NOT DISTINCT FROM p.reference_no
WHERE status <> 'MATCHED'
