"""End-to-end jobs: each reads a data folder, runs its plan and, where the
job's purpose is a table, writes it under the session's checkpoint folder."""
