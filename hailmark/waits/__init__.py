"""Service quality metrics: rider wait times by company."""
