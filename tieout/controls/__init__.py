"""Control reports that go beyond key presence: breaks, amounts, branches, timing and audit samples."""
