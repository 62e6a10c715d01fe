"""Column expressions shared by the jobs: name matching, money, text and sheet cells."""
