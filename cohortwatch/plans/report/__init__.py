"""The four-table adverse-event report: overview, subject incidence, event frequency and listing."""
