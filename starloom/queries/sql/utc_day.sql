timezone('UTC', ${of})::DATE
