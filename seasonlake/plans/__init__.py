"""Load plans: dataset definitions, football presets and run orchestration."""
