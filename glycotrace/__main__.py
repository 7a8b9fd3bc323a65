from glycotrace.cli import main

main()
