"""Sources and sinks: day series, the dimension table and its layouts,
holiday payloads and their CSV export, and the shared folder for job output."""
