-- uses: comment_summary
SELECT * FROM comment_summary
