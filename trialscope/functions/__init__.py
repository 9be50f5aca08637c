"""Column expressions shared by the jobs: text rules, dates, codes and display."""
