"""Incremental maintenance of loans, renewal logs and fee revenue from
streamed exports."""
