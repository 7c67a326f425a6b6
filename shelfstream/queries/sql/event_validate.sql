SELECT seq AS submission_id, status, fields FROM judged_submissions
