"""Column expressions shared by the operators (text, time, legacy forms)."""
