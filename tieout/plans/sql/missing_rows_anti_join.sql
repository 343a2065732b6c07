SELECT e.reference_no, reference_no_fwd, branch_code, description
FROM shaped_entries e JOIN presence p ON e.reference_no IS NOT DISTINCT FROM p.reference_no
WHERE status = 'GL_ONLY'
