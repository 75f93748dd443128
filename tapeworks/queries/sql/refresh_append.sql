SELECT * FROM @appended_summary
