SELECT side, batch_id, record_no, reference_no AS raw_reference FROM staged_cells WHERE kept_as = 'tables'
