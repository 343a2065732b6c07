-- Common table expressions that every other SQL file may use. They state the default scope.
requests AS (
    SELECT 'event_history_external' AS history, * FROM event_history_external
    UNION ALL
    SELECT 'event_history_externals', * FROM event_history_externals
),
cleaning AS (
    SELECT
        ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
         '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS missing_words,
        '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$' AS padding
),

-- Request payloads.
payload_states AS (
    SELECT *,
        CASE
            WHEN request_data IS NULL THEN 'NULL'
            WHEN NOT json_valid(request_data) THEN 'INVALID'
            -- DuckDB tolerates trailing commas, NaN and Infinity; strict JSON does not.
            WHEN regexp_matches(regexp_replace(request_data, '"([^"\\]|\\.)*"', '""', 'g'),
                                '(?i),\s*[\]}]|nan|inf') THEN 'INVALID'
            WHEN regexp_matches(request_data, '^\s*\{') THEN 'OBJECT'
            ELSE 'NOT_OBJECT'
        END AS payload_state
    FROM requests
),
payload_members AS (
    -- Reversed, so that the first position of a name is its last occurrence in the payload.
    SELECT *,
        list_reverse(json_keys(if(payload_state = 'OBJECT', request_data, '{}'))) AS member_names,
        list_reverse(json_extract(if(payload_state = 'OBJECT', request_data, '{}'), '$.*')) AS member_values
    FROM payload_states
),
parsed_requests AS (
    SELECT * EXCLUDE (member_names, member_values),
        member_values[list_position(member_names, 'nomor_referensi')] ->> '$' AS nomor_referensi,
        member_values[list_position(member_names, 'nomor_referensi_fwd')] ->> '$' AS nomor_referensi_fwd,
        member_values[list_position(member_names, 'keterangan')] ->> '$' AS keterangan
    FROM payload_members
),

-- The two extracts, over all dates and for the period.
all_ledger AS (
    SELECT j.journal_date AS journaldate, j.transaction_date, j.userid_create, j.journal_no, j.branch_code,
        j.reference_no, j.reference_no_fwd, j.serial_no AS nomorseri, j.description AS jurnaldescription,
        i.amount_debit, i.amount_credit, i.description
    FROM journal j JOIN journalitem i ON i.fl_journal = j.journal_no
    WHERE i.fl_account = '2112003' AND j.journal_date IS NOT NULL
),
all_downstream AS (
    SELECT history, request_datetime, response_datetime, event_id, account_id, branch_code, amount, jenis_mutasi,
        nomor_referensi, nomor_referensi_fwd, keterangan,
        if(jenis_mutasi = 'D', amount, NULL) AS amount_debit, if(jenis_mutasi = 'C', amount, NULL) AS amount_credit
    FROM parsed_requests JOIN gl_posting USING (event_id) JOIN account_created USING (account_id)
    WHERE product_id IN ('product_a', 'product_b') AND request_datetime IS NOT NULL AND payload_state <> 'INVALID'
),
ledger AS (
    SELECT * FROM all_ledger WHERE journaldate >= TIMESTAMP '2024-08-01' AND journaldate < TIMESTAMP '2024-09-01'
),
downstream AS (
    SELECT * EXCLUDE (history) FROM all_downstream
    WHERE request_datetime BETWEEN TIMESTAMP '2024-08-01' AND TIMESTAMP '2024-09-01'
),

-- Staged delimited files. A header is the line without a record number.
delimited_lines AS (
    SELECT file_name, NULL::BIGINT AS record_no, field_sep, regexp_replace(header_text, '^\x{FEFF}', '') AS line
    FROM staged_files
    UNION ALL
    SELECT file_name, record_no, field_sep, nullif(record_text, '')
    FROM staged_records JOIN staged_files USING (file_name)
),
delimited_cells AS (
    SELECT file_name, record_no,
        list_transform(
            regexp_extract_all(line || field_sep, '("(?:[^"]|"")*"|[^' || field_sep || ']*)[' || field_sep || ']', 1),
            lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)) AS cells
    FROM delimited_lines
),
rated_files AS (
    SELECT file_name, batch_id, side,
        list_transform(cells, lambda cell: upper(regexp_replace(cell, padding, '', 'g'))) AS column_names,
        CASE
            WHEN list_unique(column_names) < len(column_names) THEN 'COLLIDING_NAMES'
            WHEN NOT list_contains(column_names, if(side = 'GL', 'REFERENCE_NO', 'NOMOR_REFERENSI')) THEN 'MISSING_KEY'
            ELSE 'OK'
        END AS verdict
    FROM staged_files JOIN delimited_cells USING (file_name), cleaning
    WHERE record_no IS NULL
),
loaded_records AS (
    SELECT file_name, record_no, batch_id, side, column_names,
        list_transform(cells, lambda cell: if(list_contains(missing_words, cell), NULL, cell)) AS filled,
        filled[list_position(column_names, if(side = 'GL', 'REFERENCE_NO', 'NOMOR_REFERENSI'))] AS reference_no,
        filled[list_position(column_names,
            if(side = 'GL', 'REFERENCE_NO_FWD', 'NOMOR_REFERENSI_FWD'))] AS reference_no_fwd,
        filled[list_position(column_names, 'BRANCH_CODE')] AS branch_code,
        filled[list_position(column_names, if(side = 'GL', 'DESCRIPTION', 'KETERANGAN'))] AS description,
        filled[list_position(column_names, 'AMOUNT_DEBIT')] AS amount_debit,
        filled[list_position(column_names, 'AMOUNT_CREDIT')] AS amount_credit
    FROM rated_files JOIN delimited_cells USING (file_name), cleaning
    WHERE verdict = 'OK' AND record_no IS NOT NULL AND len(cells) <= len(column_names)
),

-- Both extracts in one cleaned shape, and their keys.
raw_entries AS (
    SELECT 'GL' AS side, NULL AS history, journal_no AS document_id, journaldate AS posted_at,
        coalesce(transaction_date, journaldate) AS occurred_at, userid_create, NULL AS account_id, NULL AS jenis_mutasi,
        NULL AS amount, branch_code AS raw_branch, reference_no AS raw_reference, reference_no_fwd AS raw_forward,
        description, amount_debit, amount_credit
    FROM all_ledger
    UNION ALL
    SELECT 'DOWNSTREAM', history, event_id, request_datetime, request_datetime, NULL, account_id, jenis_mutasi,
        amount, branch_code, nomor_referensi, nomor_referensi_fwd, keterangan, amount_debit, amount_credit
    FROM all_downstream
),
all_entries AS (
    SELECT raw_entries.*,
        if(list_contains(missing_words, raw_reference), NULL,
            regexp_replace(raw_reference, padding, '', 'g')) AS reference_no,
        if(list_contains(missing_words, raw_forward), NULL,
            regexp_replace(raw_forward, padding, '', 'g')) AS forward_key,
        if(list_contains(missing_words, raw_branch), NULL,
           regexp_replace(raw_branch, '^[+-]?', '\0' || repeat('0', 3 - length(raw_branch)))) AS branch_code,
        coalesce(amount_debit, 0)::DECIMAL(38, 2) AS debit,
        coalesce(amount_credit, 0)::DECIMAL(38, 2) AS credit
    FROM raw_entries, cleaning
),
entries AS (
    SELECT * FROM all_entries
    WHERE posted_at >= TIMESTAMP '2024-08-01'
        AND (posted_at < TIMESTAMP '2024-09-01' OR side = 'DOWNSTREAM' AND posted_at = TIMESTAMP '2024-09-01')
),
presence AS (
    SELECT reference_no, count(*) FILTER (side = 'GL') AS gl_rows, count(*) FILTER (side <> 'GL') AS downstream_rows,
        if(count(DISTINCT side) = 2, 'MATCHED', min(side) || '_ONLY') AS status
    FROM entries GROUP BY reference_no
),
timelines AS (
    SELECT reference_no, count(*) FILTER (side = 'GL') AS gl_rows, count(*) FILTER (side <> 'GL') AS downstream_rows,
        min(posted_at) FILTER (side = 'GL') AS first_booked_at,
        min(posted_at) FILTER (side <> 'GL') AS first_requested_at,
        if(count(DISTINCT side) = 2, 'MATCHED', min(side) || '_ONLY') AS status
    FROM all_entries GROUP BY reference_no
),

-- The period's two reports.
shaped_entries AS (
    SELECT side, posted_at, document_id, reference_no,
        if(list_contains(missing_words, raw_forward), NULL, raw_forward) AS reference_no_fwd, branch_code,
        if(list_contains(missing_words, description), NULL, description) AS description
    FROM entries, cleaning
),
placed_entries AS (
    SELECT *, row_number() OVER (
        PARTITION BY side
        ORDER BY if(side = 'GL', NULL, posted_at) DESC, posted_at, if(side = 'GL', document_id, ''),
            reference_no NULLS FIRST, reference_no_fwd NULLS FIRST, branch_code NULLS FIRST, description NULLS FIRST) AS place
    FROM shaped_entries
),
first_entries AS (
    SELECT * FROM placed_entries QUALIFY place = min(place) OVER (PARTITION BY side, reference_no)
),
reports AS (
    SELECT if(side = 'GL', 'gl_to_downstream', 'downstream_to_gl') AS report,
        row_number() OVER (PARTITION BY side ORDER BY place) AS row_no,
        f.reference_no, reference_no_fwd, branch_code, description, status
    FROM first_entries f JOIN presence p ON f.reference_no IS NOT DISTINCT FROM p.reference_no
    WHERE side = 'DOWNSTREAM' OR status = 'GL_ONLY'
),

-- Usable keys on one side only.
breaks AS (
    SELECT reference_no, min(side) || '_ONLY' AS status, min(branch_code) AS branch_code,
        min(occurred_at) AS occurred_at, count(*) AS row_count, sum(credit - debit) AS net_amount
    FROM entries WHERE reference_no <> '' GROUP BY reference_no HAVING count(DISTINCT side) = 1
),
cutoff_breaks AS (
    SELECT reference_no, status,
        max(posted_at) FILTER (posted_at < TIMESTAMP '2024-08-01') AS last_before,
        min(posted_at) FILTER (posted_at >= TIMESTAMP '2024-09-01') AS first_after
    FROM breaks JOIN all_entries USING (reference_no) WHERE status <> side || '_ONLY' GROUP BY reference_no, status
),

-- The reports of earlier batches, whether they were kept as tables or as files.
staged_cells AS (
    SELECT 'tables' AS kept_as, batch_id, record_no, 'GL' AS side, reference_no, reference_no_fwd, branch_code,
        description, NULL::VARCHAR[] AS column_names
    FROM staged_ledger
    UNION ALL
    SELECT 'tables', batch_id, record_no, 'DOWNSTREAM', nomor_referensi, nomor_referensi_fwd, branch_code,
        keterangan, NULL
    FROM staged_downstream
    UNION ALL
    SELECT 'files', batch_id, record_no, side, reference_no, reference_no_fwd, branch_code, description, column_names
    FROM loaded_records
    WHERE side IN ('GL', 'DOWNSTREAM')
        AND batch_id IN (SELECT batch_id FROM rated_files WHERE side = 'GL' AND verdict = 'OK')
        AND batch_id IN (SELECT batch_id FROM rated_files WHERE side = 'DOWNSTREAM' AND verdict = 'OK')
),
staged_entries AS (
    SELECT kept_as, batch_id, record_no, side, column_names,
        if(list_contains(missing_words, reference_no), NULL,
            regexp_replace(reference_no, padding, '', 'g')) AS reference_no,
        if(list_contains(missing_words, reference_no_fwd), NULL, reference_no_fwd) AS reference_no_fwd,
        if(list_contains(missing_words, branch_code), NULL,
           regexp_replace(branch_code, '^[+-]?', '\0' || repeat('0', 3 - length(branch_code)))) AS branch_code,
        if(list_contains(missing_words, description), NULL, description) AS description
    FROM staged_cells, cleaning
),
staged_first_entries AS (
    SELECT *, if(count(DISTINCT side) OVER (PARTITION BY kept_as, batch_id, reference_no) = 2, 'MATCHED',
        side || '_ONLY') AS status
    FROM staged_entries
    QUALIFY row_number() OVER (PARTITION BY kept_as, batch_id, reference_no ORDER BY side, record_no) = 1
),
staged_reports AS (
    SELECT kept_as, column_names, batch_id, if(side = 'GL', 'gl_to_downstream', 'downstream_to_gl') AS report,
        row_number() OVER (PARTITION BY kept_as, batch_id, side ORDER BY record_no) AS row_no,
        reference_no, reference_no_fwd, branch_code, description, status
    FROM staged_first_entries
),
table_reports AS (
    SELECT * EXCLUDE (kept_as, column_names) FROM staged_reports WHERE kept_as = 'tables'
),

-- The periods of earlier runs.
dated_runs AS (
    SELECT batch_id, requested_at,
        if(regexp_full_match(start_date, '\d{4}-\d\d?-\d\d?'), try_cast(start_date AS DATE), NULL) AS period_start,
        if(regexp_full_match(end_date, '\d{4}-\d\d?-\d\d?'), try_cast(end_date AS DATE), NULL) AS period_end
    FROM batch_runs
),
valid_runs AS (
    SELECT * FROM dated_runs WHERE period_start IS NOT NULL AND period_end IS NOT NULL
)
