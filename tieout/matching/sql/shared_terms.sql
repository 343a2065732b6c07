-- Common table expressions that state the matching rules pair by pair.
gl_breaks AS (SELECT * FROM breaks WHERE status = 'GL_ONLY'),
downstream_breaks AS (SELECT * FROM breaks WHERE status = 'DOWNSTREAM_ONLY'),
break_links AS (
    SELECT reference_no, status, reference_no AS link FROM breaks
    UNION
    SELECT reference_no, status, forward_key FROM breaks JOIN entries USING (reference_no) WHERE forward_key <> ''
),
linked_pairs AS (
    SELECT DISTINCT own.reference_no, own.status, other.reference_no AS partner
    FROM break_links own JOIN break_links other ON own.link = other.link AND own.status <> other.status
),
loose_breaks AS (
    SELECT *, ltrim(upper(regexp_replace(reference_no, '[^A-Za-z0-9]', '', 'g')), '0') AS loose_key
    FROM breaks
    QUALIFY loose_key <> '' AND count(DISTINCT status) OVER (PARTITION BY loose_key) = 2
),
similar_pairs AS (
    -- One edit touches at most two neighbouring characters, so it leaves the first or the last third unchanged.
    SELECT g.reference_no AS typed, d.reference_no AS meant, g.net_amount = d.net_amount AS same_amount,
        list_min(list_filter(range(1, length(typed) + 2), lambda i: typed[i] <> meant[i])) AS place
    FROM gl_breaks g JOIN downstream_breaks d
        ON starts_with(g.reference_no, left(d.reference_no, length(d.reference_no) // 3))
        OR ends_with(g.reference_no, right(d.reference_no, length(d.reference_no) // 3))
),
mistyped_pairs AS (
    SELECT typed AS gl_reference, meant AS downstream_reference,
        CASE
            WHEN length(typed) > length(meant) AND typed[place + 1:] = meant[place:] THEN 'INSERT'
            WHEN length(typed) < length(meant) AND typed[place:] = meant[place + 1:] THEN 'DELETE'
            WHEN length(typed) <> length(meant) THEN NULL
            WHEN typed[place + 1:] = meant[place + 1:] THEN 'REPLACE'
            WHEN typed[place:] = meant[place + 1] || meant[place] || meant[place + 2:] THEN 'SWAP'
        END AS edit_kind,
        same_amount
    FROM similar_pairs
    WHERE edit_kind IS NOT NULL
),
close_pairs AS (
    SELECT g.reference_no AS gl_reference, d.reference_no AS downstream_reference, d.net_amount,
        g.net_amount AS gl_amount,
        epoch_us(g.occurred_at) - epoch_us(d.occurred_at) AS gap_microseconds
    FROM gl_breaks g JOIN downstream_breaks d USING (branch_code)
    WHERE g.net_amount <> 0 AND abs(gap_microseconds) <= 600000000
),
candidate_pairs AS (SELECT * EXCLUDE (gl_amount) FROM close_pairs WHERE gl_amount = net_amount)
