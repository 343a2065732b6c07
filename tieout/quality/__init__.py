"""Data quality audits for dropped, duplicated or unparseable source records that reconciliation would miss."""
