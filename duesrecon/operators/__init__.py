"""DataFrame-to-DataFrame steps: repeated keys (``keys``), standardization and date checks
(``cleaning``), tier matching (``matching``), audits (``audit``), reports (``summaries``) and
identity linking (``identity``).  None of them writes, collects rows or reads the clock."""
